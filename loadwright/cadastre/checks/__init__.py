"""Checks to run on sources before they are loaded."""
