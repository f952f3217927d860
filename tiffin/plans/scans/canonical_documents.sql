FROM document_texts
