"""Generic ``DataFrame -> DataFrame`` operators with no lending-specific logic."""
