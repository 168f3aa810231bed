"""Ad click pipelines: click counts, time to next click and download prediction."""
