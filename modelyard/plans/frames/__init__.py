"""Camera frame pipelines: lane detection and motion estimation."""
