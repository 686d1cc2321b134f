"""Readers of raw logs, the IP range library and document exports."""
