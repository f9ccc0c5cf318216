"""Sources and sinks: the trip tables, CSV text, zipped exports, the enriched
folder, the KPI file and the catalog table."""
