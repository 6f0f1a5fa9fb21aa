"""Readers: tables, landed pages, archives, workbook sheets and listings."""
