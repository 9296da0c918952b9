"""The nine denormalised data marts that serve reporting and search."""
