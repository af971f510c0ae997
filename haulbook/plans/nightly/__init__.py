"""The nightly batch and related maintenance jobs."""
