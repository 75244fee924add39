"""End-to-end jobs and the table-folder query layer."""
