"""Sources: tables, files and topics as batch or streaming DataFrames."""
