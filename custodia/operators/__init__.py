"""DataFrame -> DataFrame operators for custody histories."""
