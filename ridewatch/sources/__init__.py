"""Readers for the ride tables, the ride topic and file replays."""
