"""Readers for landed feed fetches and the landed change topic."""
