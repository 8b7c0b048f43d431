"""Writers for job outputs: run directories, manifests, job requests and tables bucketed by key."""
