"""DataFrame -> DataFrame operators over readings of all sensors at once."""
