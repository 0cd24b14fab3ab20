"""Readers and writers of request logs, collector lines, hit stores and exports."""
