"""Writers for monthly tables, keyed tables, CSV reports and workbooks."""
