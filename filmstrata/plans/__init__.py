"""Dataset definitions, expressed as DataFrame transformations."""
