"""The offline feature store: feature views, point-in-time retrieval and table maintenance."""
