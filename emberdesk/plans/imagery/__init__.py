"""Catalogue and download satellite scenes, and derive map layers from them."""
