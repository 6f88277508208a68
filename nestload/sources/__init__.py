"""Sources and sinks: table reads, API fetching, the raw zone and JSON scans."""
