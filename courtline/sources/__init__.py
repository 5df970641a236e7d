"""Sources and sinks: feed tables, workbook folders, manifests, CSV and catalog tables."""
