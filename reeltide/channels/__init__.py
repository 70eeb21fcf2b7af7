"""Channel statistics, handle resolution, upload lists and change history."""
