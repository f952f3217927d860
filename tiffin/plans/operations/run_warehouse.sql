FROM table_counts
