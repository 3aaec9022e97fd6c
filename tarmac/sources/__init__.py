"""Readers for delivered files and archived raw tables. They return text and do no typing."""
