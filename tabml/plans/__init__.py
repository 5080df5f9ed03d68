"""Jobs over stored tables, one function of (spark, data_dir) each, with reference SQL beside them."""
