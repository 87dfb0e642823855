"""Writers: lake tables, run archives, status tables, raw files and workbooks."""
