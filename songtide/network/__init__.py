"""The network of artists who share tracks in the catalog."""
