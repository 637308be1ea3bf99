"""Composed jobs: from input folders to published layers and reports."""
