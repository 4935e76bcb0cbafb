"""Query-level jobs taking (spark, data_dir), and the SQL that states their expected rows."""
