from innmart.cli import main

main()
