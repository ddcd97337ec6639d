"""Jobs that process documents about people: JSON profiles and text files in labelled directories."""
