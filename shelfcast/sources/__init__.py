"""Data readers and writers. Writes never delete or overwrite existing files."""
