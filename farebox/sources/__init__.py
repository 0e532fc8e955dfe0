"""Sources and sinks: input tables, landing files, the zone lookup and the warehouse."""
