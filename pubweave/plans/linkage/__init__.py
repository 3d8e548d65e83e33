"""Entity resolution for works, journals and persons."""
