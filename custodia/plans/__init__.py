"""Jobs and queries: compositions of the operators over the stored tables.

Every query function takes (spark, data_dir), reads the tables it needs from
`<data_dir>/<table>.parquet` and returns a lazy DataFrame.
"""
