"""Shipment dispatch and driver and vehicle management."""
