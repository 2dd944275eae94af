"""Report definitions for bookings, fleet, payments, utilisation, vehicle use and issues."""
