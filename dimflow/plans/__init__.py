"""Batch jobs and reports of the station-mapping and vehicle datasets."""
