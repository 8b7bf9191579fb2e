"""Jobs: cleaning, analytics, warehouse loads and end-to-end pipelines."""
