-- include plans/rebuild_through_silver
