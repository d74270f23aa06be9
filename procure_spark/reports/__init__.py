"""Purchasing and inventory reports. Amounts are exact decimals, and units are never converted."""
