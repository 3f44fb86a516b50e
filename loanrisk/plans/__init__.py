"""Jobs over a folder of loan tables, each a function of (spark, tables_dir), and the stored-stage pipeline."""
