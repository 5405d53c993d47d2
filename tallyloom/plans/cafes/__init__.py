"""Cafe pipeline: normalises daily reports and JSON menus into four tables for sales, menu and geospatial reports."""
