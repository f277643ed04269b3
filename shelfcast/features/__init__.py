"""Encodings that turn titles and requests into model features."""
