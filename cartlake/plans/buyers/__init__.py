"""Buyer-level reports. A buyer is a person with one or more customer accounts."""
