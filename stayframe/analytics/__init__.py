"""Stay, amenity, occupancy and pricing analytics beyond the three published reports."""
