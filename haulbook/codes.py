"""Codes used in the operational tables. Comparisons are case- and whitespace-sensitive."""

# Customer type codes and their names in the migrated schema.
CUSTOMER_TYPES = {"R": "Regular", "P": "Premium", "C": "Contract", "G": "Government"}

# Normal, high and urgent.
PRIORITIES = ["N", "H", "U"]

OPEN_ORDER_STATUSES = ["Pending", "Assigned", "PickedUp", "InTransit", "OnHold"]
ACTIVE_SHIPMENT_STATUSES = ["Assigned", "PickedUp", "InTransit"]
EN_ROUTE_STATUSES = ["PickedUp", "InTransit"]
TERMINAL_STATUSES = ["Delivered", "Failed", "Cancelled"]

ORDER_STATUSES = OPEN_ORDER_STATUSES + TERMINAL_STATUSES
SHIPMENT_STATUSES = ACTIVE_SHIPMENT_STATUSES + TERMINAL_STATUSES
DRIVER_STATUSES = ["Available", "OnRoute", "OffDuty", "Terminated", "LOA"]
VEHICLE_STATUSES = ["Available", "InUse", "Maintenance", "Retired"]
INVOICE_STATUSES = ["Draft", "Sent", "Paid", "PartialPaid", "Overdue", "Void"]

# Statuses that propagate between a shipment and its order.
CASCADING_STATUSES = EN_ROUTE_STATUSES + TERMINAL_STATUSES

# Invoices in any other status, including unknown ones, are considered outstanding.
CLOSED_INVOICE_STATUSES = ["Paid", "Void"]
