"""Item-to-item recommendations as PySpark batch and streaming jobs."""
