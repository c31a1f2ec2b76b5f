"""Sources and sinks: raw tables, the fetched feed, zones, the warehouse and the lake."""
