"""Feature tables and reports for devices, phones, events and apps."""
