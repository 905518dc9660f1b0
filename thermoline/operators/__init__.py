"""DataFrame -> DataFrame operators over landings, readings and daily rows."""
