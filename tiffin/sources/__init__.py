"""Raw data sources: landing tables, landed JSON files and live source systems."""
