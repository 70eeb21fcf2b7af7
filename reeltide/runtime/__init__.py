"""What all jobs need from the cluster: a session, its file systems, a shared scratch folder, and sizes."""
