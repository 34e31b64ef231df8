"""Jobs over input folders, and the multi-step pipelines that write staging, scores and marts."""
