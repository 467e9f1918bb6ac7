"""Feed decoding, raw folders, table readers, mart sinks and catalog publication."""
