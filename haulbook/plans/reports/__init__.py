"""Read-only reports for dispatch, fleet management and finance."""
