"""Reports on the invoice store and the logs, implemented as DataFrame transformations.

Unless a report says otherwise, strings are compared exactly and sorted by code point, null
amounts are treated as 0, and negative invoices (credit notes) are included.
"""
