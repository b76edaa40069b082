"""Sources and sinks: input tables, datasets, image files, saved models and result folders."""
