{{rolled_up}}
