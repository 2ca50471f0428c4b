"""Sources and sinks: landed feed tables, CSV feed files and the layered
table store the pipeline writes to."""
