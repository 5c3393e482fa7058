"""Raw landed feeds in, report files and exports out."""
