"""Sources: the decoded message tables, the file-share listing, CSV dumps."""
