"""Reading landed tables and topics; writing datasets, exports and documents."""
