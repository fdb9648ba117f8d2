"""carestar subpackage."""
