"""Build the staging view and the engagement mart from stored JSON documents."""
