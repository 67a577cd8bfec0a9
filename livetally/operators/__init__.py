"""Generic changelog operators, independent of the customer, order and line item schemas."""
