"""Reading and writing tables: catalog tables and Parquet paths, delimited
files (held as lines or read from paths), text and XML files, Python rows and
RDDs, JDBC databases and relational sources behind one interface."""
