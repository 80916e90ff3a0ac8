"""Reading landed tables and uploads; writing lasting tables and reports."""
