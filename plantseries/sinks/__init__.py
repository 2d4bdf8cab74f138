"""Writers for wide export files and reports, and file delivery to the receiver."""
